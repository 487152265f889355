"""quarry: document indexing, vector search and corpus statistics on Spark.

The package is organised by role:

- ``quarry.functions``  native column expressions (text, hashing, vectors)
- ``quarry.operators``  DataFrame-in / DataFrame-out building blocks
- ``quarry.sources``    readers and writers (path lists, files, PDFs, JSON records, index storage)
- ``quarry.plans``      whole jobs over a folder of input tables
- ``quarry.streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
