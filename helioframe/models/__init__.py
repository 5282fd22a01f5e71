"""Model training and inference. Spark prepares, packs and distributes the rows; NumPy does the linear algebra."""
