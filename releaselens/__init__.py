"""releaselens: product-release sales analytics on Spark DataFrames.

Rankings and market shares, scorecards, regional breakdowns, correlations,
histograms and densities, trend and forest models, export parsing and report
streams, all as lazy DataFrame-to-DataFrame functions.
"""
