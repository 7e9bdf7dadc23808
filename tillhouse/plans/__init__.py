"""Job orchestration: the daily mart build and the lists of tables to publish."""
