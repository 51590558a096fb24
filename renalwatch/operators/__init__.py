"""Generic DataFrame operators with no clinical meaning."""
