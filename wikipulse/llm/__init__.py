"""Operations on text corpora for language-model training.

Each module holds one operator on DataFrames and, at its end, the function
``(spark, tables_dir) -> DataFrame`` that applies it to a stored corpus.
"""
