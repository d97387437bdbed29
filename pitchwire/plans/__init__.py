"""The jobs. Each public function takes ``(spark, tables_dir)`` - the folder
holding the input tables - and returns a DataFrame."""
