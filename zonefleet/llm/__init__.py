"""Operations for preparing text corpora for language-model training.

Each module holds one operator as a function from DataFrames to DataFrames;
``jobs`` applies them to the tables ``documents``, ``embeddings``, ``labels``
and ``conversations`` of a folder.
"""
