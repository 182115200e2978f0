"""starforge: nested social-media records to a validated star schema, on Spark.

The library turns landed user documents (users, their posts, and each post's
comments, reactions and tags) into four dimensions and one engagement fact,
reports data-quality findings, loads only unseen rows into a warehouse, and
answers analytical questions over the modelled data.

Layout:

* ``functions``  column expressions (time parsing, keys, repair of text lists)
* ``operators``  generic DataFrame -> DataFrame building blocks and checks
* ``sources``    readers and writers (Parquet, JSON staging, JDBC)
* ``plans``      the star-schema builders, reports, analytics and jobs
* ``streaming``  Structured Streaming versions of the transform and load
"""

__version__ = "0.1.0"
