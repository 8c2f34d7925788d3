SELECT coalesce(has_transaction, false) AS has_transaction,
       coalesce(has_card, false) AS has_card,
       coalesce(has_account, false) AS has_account,
       coalesce(has_client, false) AS has_client,
       coalesce(has_blacklist, false) AS has_blacklist,
       coalesce(has_terminal, false) AS has_terminal,
       count(*) AS joined_rows, count(DISTINCT trans_id) AS distinct_ids
FROM ${joined_versions}
GROUP BY ALL
