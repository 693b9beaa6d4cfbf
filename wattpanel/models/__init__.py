"""Usage regression models, fitted from sufficient statistics aggregated in Spark.

The direct least-squares solver in ``pyspark.ml`` supports at most 4,096 features, which one-hot encoded
locations quickly exceed. Above that limit, its optimiser needs hundreds of passes over the bills. This package
aggregates the bills into sufficient statistics once and fits any number of models from them.
"""
