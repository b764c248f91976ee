"""sparkworks: batch and streaming analytics jobs expressed as Spark DataFrame plans.

Sub-packages:

* ``sources``   - table readers, file formats and record parsers (logs, FASTQ, FASTA)
* ``operators`` - reusable relational, text, graph, statistics and machine-learning steps
* ``functions`` - column expressions and user functions (scalar, table, aggregate)
* ``plans``     - the named jobs, one function ``(spark, data_dir) -> DataFrame`` each
* ``streaming`` - Structured Streaming jobs over arriving files
"""
