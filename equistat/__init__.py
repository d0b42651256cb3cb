"""equistat: group-fair clustering and stream frequency estimation on Spark.

The library is a set of functions that take and return Spark DataFrames:

* ``sources``   read and validate raw inputs (recorded integer feeds, labelled
  point tables, uploaded point text files) and write point text.
* ``functions`` column expressions shared by the operators (strict number
  parsing, squared distances, affine hashes).
* ``operators`` the data work: nearest-center assignment, clustering metrics,
  the fair center update, Lloyd iterations, exact frequencies, top-K and the
  Count-Min / Count Sketch family.
* ``streaming`` Structured Streaming jobs over a feed: checkpointed running
  counts and sketches, and a threshold gate that accepts whole batches.
* ``plans``     end-to-end jobs over a folder of tables, one function per job.
"""

__version__ = "0.1.0"
