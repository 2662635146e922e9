"""doughcast: retail demand forecasting on PySpark.

POS export lines become daily demand per store and product; calendar, holiday,
promotion, product-tag and weather features feed one model per store; the
forecasts become order quantities and are scored against actual sales and a
trailing-average baseline. Jobs live in :mod:`doughcast.plans`.
"""
