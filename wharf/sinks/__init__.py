"""Writers: delimited text exports."""
