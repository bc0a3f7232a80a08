"""keelson: binary classification of tabular data on Spark.

Curate raw connection, diagnosis and sparse-feature inputs into labeled
feature tables, split them reproducibly, train linear models (logistic
regression and linear SVM by full-batch gradient descent, or logistic
regression by L-BFGS), sweep and rank hyperparameters, report evaluation
metrics as DataFrames, and save models that score new tables or streams.

Subpackages:

* ``sources``   -- typed readers and writers (tables, CSV lines, text, LIBSVM, Parquet, models)
* ``functions`` -- column expressions (hash splits, parsers, labels)
* ``operators`` -- reusable DataFrame operators (indexing, features, splits,
  training, scoring, metrics, data quality, model selection)
* ``plans``     -- end-to-end jobs over the connection, diagnosis, sparse and document tables
* ``streaming`` -- Structured Streaming versions of the load, encode and score jobs
"""

__version__ = "0.1.0"
