"""The report of declined but legitimate orders, and its derived views."""
