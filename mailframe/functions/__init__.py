"""Column expressions for email headers, dates, addresses, names, search patterns and UTC time."""
