"""Generate valid synthetic bank data at any scale for experiments and load tests."""
