"""Jobs: read the landed tables of a folder, run the operators, write the outputs.

Every job takes ``(spark, source_dir, ...)`` and returns its result as a
DataFrame. Tables a job must write go under the session's shared folder
(``spark.checkpoint.dir``) unless an output root is given; results are read
back from what was written, which also cuts the lineage.
"""
