"""Jobs over the raw tables.

Every public function taking ``(spark, data_dir)`` reads the raw inputs
from ``data_dir`` and returns a DataFrame; jobs that materialize stage
tables write them to a fresh folder under the session's shared work root.
"""
