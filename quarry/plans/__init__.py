"""Named analyses over a folder of Parquet tables.

Each public function takes ``(spark, root)`` where ``root`` is the folder that
holds ``<table>.parquet`` files, and returns a DataFrame.
"""
