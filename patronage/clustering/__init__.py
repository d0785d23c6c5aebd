"""K-means segmentation: feature scaling, model fitting, cluster labelling and evaluation.

Customers with identical features are interchangeable, so Spark first aggregates them into *weighted
points*. Three scores from 1 to 5 give at most 125 points regardless of the number of customers, so
`kmeans` and `quality` process them within individual tasks. Continuous features have no such bound,
so `lloyd` and `estimates` keep those points distributed across executors.
"""
