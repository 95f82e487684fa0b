"""I/O for tables, CSV downloads, classifiers, penalty files and scratch folders."""
