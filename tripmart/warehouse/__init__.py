"""The stored star schema and the jobs that load, correct, summarise and publish it."""
