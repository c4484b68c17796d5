-- After every row has arrived, the streamed flags equal the batch flags.
SELECT * FROM (__EVENT_FLAGS__)
