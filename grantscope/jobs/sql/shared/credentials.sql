SELECT * FROM role_credentials WHERE kind IN ('service_account', 'iam_role_mapping')
