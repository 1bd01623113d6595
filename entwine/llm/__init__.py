"""Operations on text corpora: extraction, deduplication, tokenization and scoring of documents.

Each module holds one operator as functions from DataFrame to DataFrame, and the job that applies it to a
source folder. Nothing outside this package imports it.
"""
