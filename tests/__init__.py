"""Library test suite. Tests that read exported tables locate them through TEST_DATA_DIR."""
