"""Sources: JDBC templates, text export files and job sources."""
