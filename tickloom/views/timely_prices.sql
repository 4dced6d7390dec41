-- Each timely tick with each of its prices once.
SELECT DISTINCT feed, base, quote, ts, price FROM record_ticks WHERE timely
