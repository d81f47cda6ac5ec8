SELECT metric, timestamp, date, hour, minute, day_of_week, day_num FROM enriched
