"""Test data and slow but simple reference implementations used to verify the library."""
