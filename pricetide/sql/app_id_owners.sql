SELECT app_id AS oauth_client_id, owner_account_id, sharing_accounts FROM owners
