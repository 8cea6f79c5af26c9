SELECT sum(COLUMNS('(.*)_ct'))::BIGINT AS "\1_delay_count" FROM facts
