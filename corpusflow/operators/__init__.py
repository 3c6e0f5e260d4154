"""DataFrame operators: trends, TF-IDF, sketches, articles, books, classifiers."""
