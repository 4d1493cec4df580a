"""The jobs, one function of (spark, folder of raw tables) each.

``orders`` (order stream priced with the currency dimension), ``cdc`` (order
change log and product versions), ``dimensions`` (currency, product and
country tables), ``service`` (service log and driver registry), ``tracking``
(page tracking lines), ``order_states`` (order states and lines),
``payments`` (nested payment messages), ``connectors`` (files, topics,
databases, catalogs and indexes). ``sql`` holds reference SQL for them.
"""
