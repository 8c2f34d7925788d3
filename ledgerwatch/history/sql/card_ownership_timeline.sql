SELECT DISTINCT rtrim(card_num, ' ') AS card_num, card.account_num, client_id, passport_num,
       greatest(card.effective_from, account.effective_from, holder.effective_from) AS held_from,
       least(card.effective_to, account.effective_to, holder.effective_to) AS held_to
FROM card_hist AS card
JOIN account_hist AS account ON account.account_num = card.account_num
JOIN client_hist AS holder ON holder.client_id = account.client
WHERE card.card_num IS NOT NULL AND held_from <= held_to
  AND card.deleted_flg = 0 AND card.effective_from IS NOT NULL
  AND account.deleted_flg = 0 AND account.effective_from IS NOT NULL
  AND holder.deleted_flg = 0 AND holder.effective_from IS NOT NULL
