"""Writers: CSV tables, rolling text files and JDBC tables."""
