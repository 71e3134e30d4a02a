"""End-to-end jobs. Each takes a SparkSession and the directory holding the
input tables (``<name>.parquet``) and returns its result as a DataFrame;
jobs that export files write them under an output folder (argument
``out_dir``, else a fresh folder under the session's output root)."""
