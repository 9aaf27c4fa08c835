-- 64-bit ids of both labels of every named link: first 8 MD5 bytes of the trimmed label, little-endian, signed.
SELECT src_name, dst_name,
       (CAST(md5_number_upper(regexp_replace(src_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS HUGEINT)
        - CASE WHEN md5_number_upper(regexp_replace(src_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) >= 9223372036854775808
               THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END)::BIGINT AS src,
       (CAST(md5_number_upper(regexp_replace(dst_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS HUGEINT)
        - CASE WHEN md5_number_upper(regexp_replace(dst_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) >= 9223372036854775808
               THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END)::BIGINT AS dst
FROM named_links
