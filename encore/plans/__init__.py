"""Ready-to-run jobs: each takes ``(spark, root)``, where ``root`` is a store folder."""
