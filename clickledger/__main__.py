from clickledger.cli import main

main()
