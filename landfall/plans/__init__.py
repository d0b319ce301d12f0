"""The jobs: each a function of ``(spark, base)`` or of the frames and paths it needs."""
