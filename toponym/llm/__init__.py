"""Operations of a training-data pipeline over tables of documents and web pages.

Each module holds one operator: a function from DataFrames to a DataFrame.
``toponym.llm.catalog`` applies them to a folder of tables.
"""
