"""Reports and jobs: the district report, income curves, levy impact, map layers, data checks."""
