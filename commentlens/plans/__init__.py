"""Jobs: each reads the tables of a data folder and returns a DataFrame.

A job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
folder per table.  Jobs that must leave tables behind (quarantines, model
stores, cleaned corpora) write them under the run folder of
:mod:`commentlens.session`.
"""
