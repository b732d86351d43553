"""Built-in jobs that read a folder of input tables, each called as ``job(spark, data_dir)``.

The tables are defined in ``arcloom.sources.tables``. Jobs that write data also take an ``output``
folder, which defaults to a new path in the cluster's shared storage.
"""
