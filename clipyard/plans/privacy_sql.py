"""DuckDB reference queries for the privacy jobs."""

from clipyard.plans.shared_sql import COMMENTS, CURRENT_RATINGS, RECORDS, date, uuid

MASKED_ACCOUNTS = r"""
    SELECT u.userid, firstname, lastname,
           CASE WHEN length(email) <= 2 THEN email
                ELSE left(email, 1) || repeat('*', length(email) - 2) || right(email, 1) END AS email_masked,
           regexp_replace(email, '(?s)^([^@]+@).*', '\1redacted.com') AS email_redacted,
           sha256(password) AS password_hash, account_locked
    FROM user_profiles u LEFT JOIN user_credentials USING (email) WHERE account_status = 'active'
"""

MASKED_PAYMENT_INFO = f"""
    WITH {RECORDS}
    SELECT {uuid("cell['userid']")} AS userid, {uuid("cell['payment_id']")} AS payment_id,
           CASE WHEN cell['card_number'] IS NOT NULL THEN '**** **** **** 1234' END AS card_number,
           {date("cell['card_expiry']")} AS card_expiry, cell['billing_address'] AS billing_address
    FROM records WHERE file_name = 'payment_info' AND userid IS NOT NULL AND payment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid, payment_id ORDER BY line_id DESC) = 1
"""

ACCOUNT_CONTRIBUTIONS = f"""
    WITH {COMMENTS}, {CURRENT_RATINGS},
    everything AS (
        SELECT userid, 'upload' AS kind, videoid, added_date AS made_at, name AS content FROM videos
        UNION ALL BY NAME
        SELECT userid, 'comment' AS kind, videoid, commented_at AS made_at, comment AS content, commentid FROM comments
        UNION ALL BY NAME
        SELECT userid, 'rating' AS kind, videoid, rating_date AS made_at, rating FROM current_ratings
    )
    SELECT * FROM everything WHERE userid IN (SELECT userid FROM user_profiles WHERE account_status = 'suspended')
"""
