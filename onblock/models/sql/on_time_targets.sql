SELECT year, month, carrier, airport, arr_flights, on_time_flag FROM dated_facts WHERE year >= 2005
