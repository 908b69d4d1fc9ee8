"""scoreflow: applicant credit-risk scoring on Spark.

Profiles raw application and credit-history tables, rolls the history
tables up into one feature row per applicant, draws exact stratified
samples and folds, trains and compares boosted-tree classifiers by exact
cross-validated ROC AUC, attributes predictions to features with
path-dependent tree Shapley values, and scores test applications and
free-form JSON records in batch or as a stream.
"""

__version__ = "0.1.0"
