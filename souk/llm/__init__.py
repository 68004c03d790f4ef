"""Jobs that prepare text collections for language-model training.

Every module holds one operator with a general interface and a thin job of
(spark, data_dir) that runs it over a whole table. Nothing else in the
library imports this subpackage.
"""
