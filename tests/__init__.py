"""Library tests. Sample data tests require ``TEST_DATA_DIR``, the folder containing sf0.001 and sf0.01."""
