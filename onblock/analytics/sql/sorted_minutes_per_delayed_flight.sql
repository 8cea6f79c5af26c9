SELECT carrier, list_sort(list(arr_delay / arr_del15)) AS minutes
FROM facts
WHERE arr_del15 > 0
GROUP BY ROLLUP (carrier)
HAVING count(*) > 0
