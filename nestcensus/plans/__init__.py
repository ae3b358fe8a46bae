"""End-to-end jobs, and one ``(spark, folder)`` entry function per query."""
