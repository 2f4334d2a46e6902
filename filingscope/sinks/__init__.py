"""Writers: delimited exports, table writes and JDBC appends."""
