"""The named jobs.  Each public function takes ``(spark, data_dir)``, reads
the raw tables in ``data_dir`` and returns a DataFrame; the load jobs also
write the warehouse tables."""
