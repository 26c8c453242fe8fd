"""Writers: bulk loads, views, partitioned tables, upserts, JDBC, work folders."""
