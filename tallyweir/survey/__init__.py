"""Developer survey ETL from uploaded CSV files to a normalized SQL database, plus analytical queries."""
