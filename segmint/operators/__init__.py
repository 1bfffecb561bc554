"""DataFrame -> DataFrame operators: cleaning, features, k-means, reports, purchases."""
