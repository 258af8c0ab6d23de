"""Batch jobs. Each takes a SparkSession and directory paths, writes its tables, and returns its main result.

Outputs are :class:`ratecast.sources.outputs.Table` directories, so every job can be safely interrupted and rerun.
"""
