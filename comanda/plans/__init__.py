"""End-to-end jobs: each takes ``(spark, root)``, reads the tables under the
dataset folder ``root`` and returns the job's result as a lazy DataFrame."""
