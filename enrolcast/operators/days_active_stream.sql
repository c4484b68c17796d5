-- After every row has arrived, the streamed counts equal the batch counts.
SELECT * FROM (__DAYS_ACTIVE__)
