"""Tests of the library. They need TEST_DATA_DIR, the folder that holds sf0.001, sf0.01 and sf0.1."""
