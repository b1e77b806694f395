"""Generic, study-independent DataFrame operators. Grouped operators accept any list of `keys`."""
