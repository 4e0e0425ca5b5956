SELECT * FROM arrival_records
