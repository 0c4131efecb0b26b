SELECT full_name AS name, phone.masked AS mask, country_cd,
    mailbox.masked || email[length(mailbox.clear) + 1:] AS mask_email, series.masked || ' ' || number.masked AS passport
FROM traders JOIN names USING (client_id)
LEFT JOIN masks phone ON phone.clear = phone_no
JOIN masks mailbox ON mailbox.clear = split_part(email, '@', 1)
JOIN masks series ON series.clear = passport_series
JOIN masks number ON number.clear = passport_no
