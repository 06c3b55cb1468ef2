"""End-to-end runs: the daily rating run, reruns, backfills and table publishing."""
