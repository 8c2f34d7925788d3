"""Query, audit and repair the SCD Type 2 histories of cards, accounts, clients and terminals."""
