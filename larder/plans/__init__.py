"""Jobs of the menu and weather data products, built from the operators.

Each public job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; jobs that publish also write their
outputs (by default into a fresh folder under the shared checkpoint folder).
"""
