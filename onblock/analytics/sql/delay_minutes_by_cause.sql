SELECT sum(COLUMNS('(carrier|weather|nas|security|late_aircraft)_delay')) AS "\1_delay_minutes"
FROM facts
